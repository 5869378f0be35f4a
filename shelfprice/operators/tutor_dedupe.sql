-- Tutor rows per trimmed, lower-cased (name, speciality); nulls form their own group.
SELECT lower(trim(name)) AS name, lower(trim(speciality)) AS speciality,
       min(tutor_id) AS first_id, count(*) AS n_rows
FROM tutor GROUP BY 1, 2
