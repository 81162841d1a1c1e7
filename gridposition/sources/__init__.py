"""Data sources: landed tables, the market service and its JSON responses, and workbooks."""
