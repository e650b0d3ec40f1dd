"""Revenue reports: subscriptions, plan changes and the health of paying customers."""
