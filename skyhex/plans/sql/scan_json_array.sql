SELECT * FROM city_objects
