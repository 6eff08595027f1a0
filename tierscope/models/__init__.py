"""Coverage models. All are trained on distributed aggregates; only coefficients are collected to the driver."""
