"""Business pipelines: reconciliation, lapsed payments, quotes, email funnel, feeds and checks."""
