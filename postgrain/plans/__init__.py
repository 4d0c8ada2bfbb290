"""Multi-report plans: chart series and the run that builds every report."""
