SELECT * FROM shots
