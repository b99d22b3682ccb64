SELECT * FROM vehicle_dimension
