-- needs: checked
SELECT record_id, motivo FROM checked WHERE motivo IS NOT NULL
