SELECT * FROM served WHERE validdate BETWEEN '2025-02-01 16:00:00Z' AND '2025-02-03 16:00:00Z'
