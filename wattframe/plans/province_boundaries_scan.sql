SELECT feature_id,
       CASE WHEN map_contains(properties, 'state') THEN properties['state']
            WHEN map_contains(properties, 'name') THEN properties['name'] ELSE 'Unknown' END AS province,
       json_extract_string(geometry, '$.type') AS geometry_type, geometry
FROM province_shapes
