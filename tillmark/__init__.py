"""Analytics for a business payments platform: staging models, marts, metrics, checks and reports."""
