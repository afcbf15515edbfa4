-- Every patient row of both hospitals in canonical columns.
SELECT PatientID AS patientid, FirstName AS first_name, LastName AS last_name,
       MiddleName AS middlename, SSN AS ssn, PhoneNumber AS phone, Gender AS gender,
       DOB AS dob, Address AS address, ModifiedDate AS modifieddate, Email AS email, source_db
FROM patients_a
UNION ALL
SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate, Email, source_db
FROM patients_b
