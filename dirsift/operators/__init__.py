"""DataFrame operators: cleaning, profiling, search, entities, answers, history, repair."""
