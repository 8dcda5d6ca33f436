"""Writers: CSV and JSON exports, appends, keyed table rewrites and partition maintenance."""
