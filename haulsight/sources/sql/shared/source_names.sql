SELECT source, load_order, source || '.csv' AS file_name
FROM unnest(['trips', 'drivers', 'vehicles', 'environment', 'incidents'])
    WITH ORDINALITY AS listed(source, load_order)
