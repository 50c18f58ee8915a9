SELECT visit_id, element, origin, value, cell ->> 'created' AS cell_created, cell ->> 'lastUpdated' AS cell_updated,
       cell ->> 'storedBy' AS stored_by, cell ->> 'providedElsewhere' AS provided_elsewhere
FROM enriched_cell
