"""Models fitted to reports and encounters. Each ``learn_`` function saves its model to a path."""
