"""Per-instrument operators: bar cleaning, actions, quote statistics, statements, panels, repair."""
