SELECT poi_id, latitude, longitude, pois.district AS stated_district, district_id, name AS boundary_name
FROM data_services pois LEFT JOIN located USING (latitude, longitude) LEFT JOIN district USING (district_id)
