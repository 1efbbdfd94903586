"""Convergence warnings for iterative model fitting."""

import warnings


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit before converging. The best result so far is used."""


def warn_not_converged(fit_name: str, max_passes: int) -> None:
    """Warn that ``fit_name`` did not converge within ``max_passes`` iterations."""
    warnings.warn(
        f"{fit_name} had not settled after {max_passes} passes",
        ConvergenceWarning,
        stacklevel=3,
    )
