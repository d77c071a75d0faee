-- The four place types.
SELECT * FROM (VALUES (1, 'Hospital o Clínica', TRUE), (2, 'Domicilio', FALSE), (3, 'Otro', FALSE),
  (4, 'No especificado', FALSE)) v(lugar_id, tipo_lugar, es_establecimiento_salud)
