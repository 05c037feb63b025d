"""Statistical models of the stored daily quotes: forecasts, per-symbol fits, segments and anomaly scores."""
