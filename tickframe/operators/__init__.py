"""DataFrame -> DataFrame operators of the tick-research workflow."""
