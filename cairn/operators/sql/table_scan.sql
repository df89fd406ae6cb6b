-- Every patients row as stored.
SELECT * FROM patients
