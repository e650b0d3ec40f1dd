"""Risk and compliance reports: chargebacks, sanctions, and related transactions or orgs."""
