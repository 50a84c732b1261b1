-- The hospital dimension of the raw export; the id is the first 15 hex digits of
-- the business key read as an integer.
SELECT CAST(('0x' || substr(hospital_key, 1, 15)) AS BIGINT) AS hospital_id, permanent_facility_id, facility_name, hospital_county, hospital_service_area, hospital_key
FROM wh_hospital
