SELECT change_seq, source_table, strftime(timezone('UTC', changed_at), '%Y-%m-%d-%H-%M-%S') AS label
FROM table_changes
