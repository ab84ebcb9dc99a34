SELECT platform, printf('%.2f%%', shown) AS padded, shown || '%' AS short
FROM (SELECT *, round_even(conversion_rate * 100 * 100, 0) / 100 AS shown FROM (${conversion_rate}))
