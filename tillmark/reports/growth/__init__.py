"""Growth reports: attribution, activation and retention."""
