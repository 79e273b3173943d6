"""Column -> Column helpers shared by every job."""

from panelskill.functions.exprs import (
    celsius,
    correlation_from,
    harmonic,
    incidence_rate,
    log_residual,
    month_start,
    nan_to_null,
    optimal_temp_flag,
    pearson,
    strict_mean,
    strict_sum,
    suitability_factor,
    truth_flag,
    varies,
)
from panelskill.functions.keys import (
    boundary_map_key,
    boundary_panel_key,
    cluster_key,
    district_key,
    history_key,
    replace_chain,
    scorecard_keys,
    typeless_key,
)
