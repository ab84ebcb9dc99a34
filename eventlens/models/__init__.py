"""Models trained on the event log. Predictive models see only historical data to avoid leakage."""
