-- The paid lines that move stock.
-- uses: line_facts
SELECT * FROM line_facts WHERE paid AND goods AND units > 0
