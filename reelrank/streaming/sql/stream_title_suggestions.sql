-- uses: suggest_titles
SELECT * FROM suggest_titles
