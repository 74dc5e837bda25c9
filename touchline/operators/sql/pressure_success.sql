SELECT * FROM pressure_success
