"""Column expressions: exact arithmetic, wall-clock time, measures, rules and field parsing."""
