FROM status_periods
