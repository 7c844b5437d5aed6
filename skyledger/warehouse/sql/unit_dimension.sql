SELECT DISTINCT md5(coalesce(dataitem_unit, '_null_')) AS unit_id, dataitem_unit AS unit,
    unit_name AS unit_description
FROM data_parameters
