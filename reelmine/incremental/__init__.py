"""Tables maintained incrementally by batch jobs that are safe to interrupt and rerun."""
