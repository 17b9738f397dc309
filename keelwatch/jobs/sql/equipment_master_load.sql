WITH exported AS {{exported_machines}}
SELECT *, if(tag IN (SELECT tag FROM equipment), 'updated', 'inserted') AS efeito FROM exported
UNION ALL
SELECT *, 'kept' FROM equipment ANTI JOIN exported USING (tag)
