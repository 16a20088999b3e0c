SELECT * FROM table_counts
