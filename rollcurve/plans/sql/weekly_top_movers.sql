-- Each week's ten strongest risers and fallers.
-- uses: weekly_changes
SELECT period_end, side,
       row_number() OVER (PARTITION BY period_end, side ORDER BY abs(move) DESC, symbol)::INT AS place,
       symbol, move
FROM (SELECT *, change / base AS move, if(change > 0, 'riser', 'faller') AS side
      FROM weekly_changes WHERE base > 0 AND change <> 0)
QUALIFY place <= 10
