"""Sources: landed tables, report archives (ZIP), delimited registry files
and central-bank series load planning."""
