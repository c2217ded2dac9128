"""DataFrame operators: roll-ups, profiling, cleaning, scaling, selection, reduction, splits."""
