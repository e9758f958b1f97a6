"""Plans: multi-stage jobs that write their outputs."""
