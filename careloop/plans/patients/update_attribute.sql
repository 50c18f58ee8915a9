SELECT patient_id, attribute_id, written_at IS NOT NULL AS updated, if(updated, last_value, value) AS value, created,
       if(updated AND uid <> 'fI1P3Mg1zOZ', written_at, lastupdated) AS lastupdated,
       if(updated AND uid <> 'fI1P3Mg1zOZ', 'trigger', storedby) AS storedby
FROM attribute LEFT JOIN attribute_write USING (patient_id, attribute_id)
