-- Human-readable cell labels.
SELECT c.id,
       coalesce(nullif(z.name, ''), 'N/A') || ' - Ряд ' || CAST(c.row_number AS VARCHAR) || ', Ячейка '
       || CAST(c.cell_number AS VARCHAR) || ' (' || CAST(c.current_fill AS VARCHAR) || '/'
       || CAST(c.capacity AS VARCHAR) || ')' AS label
FROM cells c LEFT JOIN zones z ON c.zone_id = z.id
