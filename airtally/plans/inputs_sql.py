"""Common table expressions (CTEs) shared by the reference SQL queries."""

from airtally.items import ITEMS, column


def render_per_item(template: str, separator: str = ", ") -> str:
    """Render a SQL template for each item: ``{name}`` is its name and ``{item}`` its column."""
    return separator.join(
        template.format(name=name, item=column(name)) for name in ITEMS
    )


def level_sql(value_expr: str, scale_alias: str) -> str:
    """Build a CASE expression grading ``value_expr`` against the thresholds in ``scale_alias``."""
    when_clauses = " ".join(
        f"WHEN {value_expr} < {scale_alias}.{name} AND NOT isnan({scale_alias}.{name}) THEN {level}"
        for level, name in enumerate(["good", "normal", "bad", "very_bad"])
    )
    return f"CASE {when_clauses} WHEN {value_expr} IS NOT NULL THEN 4 END"


def safe_corr(a: str, b: str) -> str:
    """Build SQL for the correlation of two non-null columns, yielding null unless both vary."""
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def build_graded_ctes(measurements: str, thresholds: str, wind: str) -> str:
    """Build CTEs for the scale, cleaned and graded records, unpivoted readings and hourly wind."""
    item_select = """SELECT '{name}' AS item, measured_at, received_at, station, latitude, longitude,
        {item} AS value FROM cleaned"""
    return f"""
    scale AS (
        SELECT replace(item_name, 'PM2.5', 'PM2_5') AS item,
               list_position([{render_per_item("'{name}'")}], item) AS item_no,
               item_name || ' in ' || unit AS label, good, normal, bad, very_bad
        FROM {thresholds} WHERE item_no IS NOT NULL),
    cleaned AS (
        SELECT measured_at, nullif(station, -1) AS station, replace(address, ',', ';') AS address,
               nullif(latitude, -1) AS latitude, nullif(longitude, -1) AS longitude,
               {render_per_item("nullif({item}, -1) AS {item}")}, received_at
        FROM {measurements}),
    unmasked AS (
        SELECT cleaned.*, {render_per_item(level_sql("{item}", "{item}_scale") + " AS {item}_quality")}
        FROM cleaned {render_per_item("JOIN scale {item}_scale ON {item}_scale.item = '{name}'", " ")}),
    graded AS (
        SELECT * REPLACE ({render_per_item("if({item}_quality < 4, {item}, NULL) AS {item}")})
        FROM unmasked),
    reading AS (
        SELECT *, {level_sql("value", "scale")} AS level, measured_at::DATE AS day,
               date_trunc('hour', measured_at) AS hour_start
        FROM ({render_per_item(item_select, " UNION ALL ")}) JOIN scale USING (item)),
    valid AS (SELECT * FROM reading WHERE level < 4),
    series AS (SELECT * FROM valid WHERE station IS NOT NULL AND measured_at IS NOT NULL),
    hourly_wind AS (SELECT * EXCLUDE (wind_site) FROM {wind} WHERE measurement_period = 'H')"""


def _lines(feed: str, schema: dict[str, str]) -> str:
    """Build the CTEs ``<feed>_checked`` (all data lines) and ``<feed>_rows`` (valid lines)."""
    patterns = {
        "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?",
        "BIGINT": r"[+-]?\d+",
        "INTEGER": r"[+-]?\d+",
        "DOUBLE": r"NaN|[+-]?\d+(\.\d+)?([eE][+-]?\d+)?",
    }

    def parse_field(field: str, dtype: str) -> str:
        quoted = f"""regexp_extract({field}, '^"((?:[^"]|"")*)', 1)"""
        text = f"""if({field} LIKE '"%', replace({quoted}, '""', '"'), {field})"""
        if dtype == "TEXT":
            return text
        well_formed = f"regexp_full_match({text}, '{patterns[dtype]}')"
        return f"if({well_formed}, try_cast({text} AS {dtype}), NULL)"

    def any_null(*dtypes: str) -> str:
        null_checks = [
            f"{name} IS NULL" for name, dtype in schema.items() if dtype in dtypes
        ]
        return " OR ".join(null_checks) or "false"

    field_exprs = ", ".join(
        f"{parse_field(f'fields[{index}]', dtype)} AS {name}"
        for index, (name, dtype) in enumerate(schema.items(), start=1)
    )
    return f"""
    {feed}_checked AS (
        SELECT file_name, line_no, line_text, {field_exprs},
               CASE WHEN line_text = '' THEN 'empty'
                    WHEN len(fields) < {len(schema)} THEN 'too_few_fields'
                    WHEN {any_null("TIMESTAMP")} THEN 'bad_time'
                    WHEN {any_null("BIGINT", "INTEGER", "DOUBLE")} THEN 'bad_number' END AS reason
        FROM (SELECT *, regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1) fields
              FROM {feed}_lines WHERE line_no > 1)),
    {feed}_rows AS (SELECT * FROM {feed}_checked WHERE reason IS NULL)"""


GRADED = build_graded_ctes("measurements", "thresholds", "wind")

MEASUREMENT_LINES = _lines(
    "measurement",
    {"measured_at": "TIMESTAMP", "station": "BIGINT", "address": "TEXT"}
    | dict.fromkeys(["latitude", "longitude", *map(column, ITEMS)], "DOUBLE"),
)
WIND_LINES = _lines(
    "wind",
    {"wind_site": "TEXT", "measured_at": "TIMESTAMP", "measurement_period": "TEXT"}
    | dict.fromkeys(
        ["average_wind_dir", "average_wind_speed", "max_wind_angle", "max_wind_speed"],
        "INTEGER",
    ),
)
THRESHOLD_LINES = _lines(
    "threshold",
    {"item_code": "BIGINT", "item_name": "TEXT", "unit": "TEXT"}
    | dict.fromkeys(["good", "normal", "bad", "very_bad"], "DOUBLE"),
)
DELIVERED_MEASUREMENTS = "(SELECT *, NULL AS received_at FROM measurement_rows)"
