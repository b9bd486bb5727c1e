-- entries and changed rows per entry type, schema, table and event
SELECT entry_type, db, table_name, event_type, count(*) AS entries,
       CAST(coalesce(sum(len(rows)), 0) AS BIGINT) AS changed_rows
FROM change_entry GROUP BY ALL
