-- Drivers with number parsed and the code sentinel as null.
SELECT driverId, driverRef, CASE WHEN regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(number AS DECIMAL(38,10))) AS BIGINT) END AS number, NULLIF(code, '\N') AS code, forename, surname, dob, nationality FROM drivers
