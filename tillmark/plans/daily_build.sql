SELECT * EXCLUDE (control_total) FROM gated_build
