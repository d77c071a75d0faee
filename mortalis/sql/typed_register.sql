-- needs: typed_lines
SELECT * EXCLUDE (en_cohorte) FROM typed_lines
