SELECT * FROM state_objects
