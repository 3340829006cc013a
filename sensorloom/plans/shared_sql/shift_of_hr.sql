(CASE WHEN hr < 12 THEN 'manana' WHEN hr < 18 THEN 'tarde' WHEN hr < 24 THEN 'noche' END)
