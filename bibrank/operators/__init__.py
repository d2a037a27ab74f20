"""DataFrame operators: extraction, graph building, ranking, reports and statistics."""
