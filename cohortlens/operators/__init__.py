"""Generic table operators: joins, lineage summaries, medians, components, grids."""
