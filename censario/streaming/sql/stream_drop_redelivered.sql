SELECT DISTINCT id_fila, id_descarga, tempo, cod_espazo, sexo, lugar_nacemento,
    if(isnan(dato_n), NULL, dato_n) AS dato_n
FROM feed_lugar
