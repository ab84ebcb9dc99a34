"""Ad hoc views of the rows, columns and counts that the reports are built from.

Use them to trace a metric back to its source events or as a starting point for a new report. Each
function is a named query.
"""
