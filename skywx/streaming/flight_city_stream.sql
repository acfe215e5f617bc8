SELECT line_id, ac_index, flight, lat, lon, alt_baro, category, aviation_time,
       distance_to_barcelona, distance_to_girona, distance_to_tarragona, ciudad
FROM $home_reports
