WITH exported AS {{exported_register}}
SELECT *, if(vehicle_id IN (SELECT vehicle_id FROM exported), 'update_preimage', 'delete')
    AS change_type
FROM (FROM vehicle_dimension EXCEPT FROM exported)
UNION ALL
SELECT *, if(vehicle_id IN (SELECT vehicle_id FROM vehicle_dimension), 'update_postimage', 'insert')
FROM (FROM exported EXCEPT FROM vehicle_dimension)
