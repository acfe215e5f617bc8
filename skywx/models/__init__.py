"""Models fitted on the archives. Predictive models train on the days before a cutoff and are evaluated on the rest."""
