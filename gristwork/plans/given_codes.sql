-- One row whose map `code` leads from 'column/category' to the given code.
given AS (
    SELECT map(list(column_name || '/' || category), list(code_value)) AS code FROM code_maps
),
