"""The dashboard, runnable jobs over a table folder, and where jobs publish their tables."""
