"""Schemas and reader for the sixteen raw tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "st_condominio": """
        id_condominio_cond bigint, id_planoconta_plc string, st_nome_cond string,
        st_fantasia_cond string, st_cep_cond string, st_cpf_cond string, st_endereco_cond string,
        st_complemento_cond string, st_bairro_cond string, st_cidade_cond string, st_uf_uf string,
        fl_ativo_cond string""",
    "st_relatorio_receita_despesa": """
        id_condominio bigint, data string, idplanocontas string, conta string, descricao string,
        valor string""",
    "relatorio_respostas": """
        id_resposta bigint, id_condominio bigint, dia date, recebido_em timestamp_ntz, status int,
        corpo string""",
    "view_empresas": """
        idempresa bigint, codigofolha bigint, razaosocial string, cnpj string, idcnae bigint,
        inicioprestacaoservicos string, ematriz boolean, inscricaoestadual string,
        statusativa boolean, idregime bigint, regimedescricao string""",
    "view_empresas_vinculos": """
        idempresa bigint, visao string, idcaracteristica bigint, caracteristica string,
        grupocaracteristica string, idservico bigint, servico string, ativo boolean,
        vencimento_alternativo int, departamento string""",
    "empresa": """
        codigoempresa bigint, marcadaguaempresa string, nomeempresa string,
        logotipoempresa string""",
    "empresasegmento": """
        codigoempresa bigint, seq bigint, datainiciosegmento timestamp_ntz, codigoestab bigint,
        codigosegmento bigint, datafimsegmento timestamp_ntz, observacaosegmento string,
        codigousuario bigint, datahoraalteracao timestamp_ntz""",
    "periodocalculo": """
        codigoempresa bigint, codigopercalculo bigint, codigotipocalc bigint, compet date,
        datainicialfolha date, datafinalfolha date, datapgto date, tiporegratribcompl string,
        seq bigint, datapgtodiret date, codigoempresacompl bigint, codigopercalccompl bigint,
        codigoempresaagrupador bigint, codigopercalculoagrupador bigint, tipointegracao string,
        tipodctocompl string, tipoapuracaoanterior string, possuiparcelamento string,
        codigosinddissidioemp double, fechado string, data_execucao date""",
    "funcpercalculo": """
        codigoempresa bigint, codigopercalculo bigint, codigofunccontr bigint, datacargo date,
        dataescala date, datalocal date, codigoempresaimp bigint, datasalario date,
        codigosind bigint, datapgtofolha date, seqcalculo bigint, codigopercalcimp bigint,
        emiteenvel string, codigousuario bigint, datahoralcto timestamp_ntz,
        datasindconvencao date, datafuncsindicato date, origemdado string, datasindcontrib1 date,
        datasindcontrib2 date, datasindcontrib3 date, datasindcontrib4 date,
        datasindcontrib5 date, datasindcontrib6 date, idfpc string, indmv string,
        dataescalavaletransp date, geroutransacaoesocial1200 string, geraresocial string,
        geroutransacaoesocial1210 string, seqfuncsalario bigint, data_execucao date""",
    "terceiropgto": """
        codigoempresa bigint, codigoterc bigint, compet date, seq bigint, codigoestab bigint,
        classiforgan string, siglaestado string, codigomunic bigint, descrservico string,
        dadobanco string, modopgto string, tipoconta string, codigobanco bigint,
        numeroagencia string, numeroconta string, digitoconta string, numerorpa string,
        gpsorigem string, tipopagamento string, percgps string, codigoimpostogps bigint,
        variacaoimpostogps string, codigooutemp bigint, codigocentrocusto bigint,
        codigolocalctb bigint, origemdado string, diastrabalhados string, indopccp string,
        acressat string, datapgto date, codigoimpostoirrf bigint, variacaoimpostoirrf string,
        geroutransacaoesocial12001 string, numerodependir string, dataemissao date,
        numero20 string, serie5 string, geroutransacaoesocial12101 string, valororigemgps string,
        valordeduzirinsscarne string, faixairrf string""",
    "folha_cadastros": "tabela string, campos array<string>",
    "contratos_respostas": """
        id_resposta bigint, empresa string, chamada string, chave string,
        recebido_em timestamp_ntz, status int, corpo string""",
    "qualidade_ocorrencias": """
        id_ocorrencia bigint, cnpj string, protocolo decimal(20,0), gravidade int, nota double,
        encerrada boolean, aberta_em timestamp, relato string""",
    "qualidade_anexos": "id_ocorrencia bigint, arquivo string, verificador bigint, conteudo binary",
    "gestao_parceiros": """
        id_parceiro bigint, cnpj string, nome string, limite decimal(38,10),
        alterado_em timestamp_ntz""",
    "gestao_lancamentos": """
        cnpj string, lote decimal(38,10), documento decimal(38,0), vencimento date,
        valor decimal(38,10), liquidado_em timestamp, historico string""",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
