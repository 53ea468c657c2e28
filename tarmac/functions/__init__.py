"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tarmac.functions.columns import (
    cyclic_month_cos, cyclic_month_sin, month_start, peak_season_flag, ratio, row_delay_rate,
)

__all__ = ["cyclic_month_cos", "cyclic_month_sin", "month_start", "peak_season_flag",
           "ratio", "row_delay_rate"]
