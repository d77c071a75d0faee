-- needs: current_typed
-- Current versions in the cohort: the records the fact load considers.
SELECT * FROM current_typed WHERE en_cohorte
