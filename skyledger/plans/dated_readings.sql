-- Every stored reading with event_time, which is null unless creation_time is a real time in the exact form.
SELECT *, CASE WHEN strftime(try_strptime(creation_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = creation_time
                AND creation_time BETWEEN '0001' AND '9999-99'
               THEN try_strptime(creation_time, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM stored_readings
