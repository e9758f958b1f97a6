"""Sources: explicit-schema table scans and the workbook decoder."""
