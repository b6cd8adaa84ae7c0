SELECT DISTINCT * FROM catalog_tags
WHERE CASE tag_name
    WHEN 'classification' THEN tag_value IN ('PII', 'Financial', 'Public')
    WHEN 'data_country' THEN tag_value IN ('USA', 'Canada', 'Mexico')
    WHEN 'owner_team' THEN tag_value IN ('Analytics', 'DataEngineering')
    WHEN 'data_sensitivity' THEN tag_value IN ('low', 'medium', 'high', 'critical')
    ELSE true
END IS NOT TRUE
