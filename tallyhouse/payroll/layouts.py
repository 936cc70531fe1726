"""DDL schemas for the payroll dimensions, in the payroll database's column order."""

from tallyhouse.sources.raw import SCHEMAS


def _override_column_types(source: str, **overrides: str) -> str:
    """Return a raw table's DDL schema with the given column types overridden."""
    columns = dict(column.split() for column in SCHEMAS[source].split(","))
    return ", ".join(
        f"{name} {data_type}" for name, data_type in (columns | overrides).items()
    )


COMPANY = _override_column_types(
    "empresa", marcadaguaempresa="binary", logotipoempresa="binary"
)

COMPANY_SEGMENT = _override_column_types(
    "empresasegmento", datainiciosegmento="date", datafimsegmento="date"
)

PAY_PERIOD = _override_column_types("periodocalculo", codigosinddissidioemp="int")

PAYSLIP = SCHEMAS["funcpercalculo"]

CONTRACTOR_PAYMENT = _override_column_types(
    "terceiropgto",
    percgps="decimal(5,2)",
    acressat="decimal(14,2)",
    valororigemgps="decimal(14,2)",
    valordeduzirinsscarne="decimal(14,2)",
    faixairrf="decimal(14,2)",
)

ESTABLISHMENT = """
    codigoempresa bigint, codigoestab bigint, datainicial date, nomeesta string,
    nomeestabcompleto string, nomefantasia string, apelidoestab string, codigotipolograd bigint,
    enderecoesta string, numenderesta string, complenderestab string, bairroenderestab string,
    dataalterender date, siglaestado string, codigomunic bigint, cependerestab string,
    dddfone string, numerofone string, dddfax string, numerofax string, caixapostal string,
    siglaestadocxp string, cepcaixapostal string, emaildpo string, email string,
    paginainternet string, datainicioativ date, dataencerativ date,
    sociedadecontaparticipacao string, inscricaoscp string, tipoinscr string,
    inscrfederal string, cpfrespcno string, suframa string, codigonaturjurid bigint,
    codigoativfederal bigint, descrativfedestab string, dataalterativfed date,
    tiporegist string, numeroregist string, dataregist date, observregist string,
    inscrestad string, codigoativestad bigint, descrativestestab string, inscrmunic string,
    codigoativmunic bigint, inscrimobiliaria string, especieestab string,
    inscrbancocentral string, inscrsusep string, descrativmunestab string, porteempresa string,
    inscrcvm string, codigotabferiado bigint, valornominalcotas decimal(14,2), caepf string,
    nomeauditor string, cvmauditor string, inscrfederalauditor string,
    capitalsocial decimal(14,2), inscrcaepf string, inscrfederalprodrural string,
    codigocategempresacliente int, certificado string, statussinczen string,
    tipoalteracaoesocial string"""

EMPLOYEE_LOCATION = """
    codigoempresa bigint, codigofunccontr bigint, datatransf date, codigoestab bigint,
    classiforgan string, livroreg string, folhalivroreg string, fichareg string,
    datahoracadast timestamp_ntz, codigomotivo bigint, tipoadmrais string, tipoadmcaged string,
    tipoafastsefip string, tipoafastrais string, tipoafastcaged string, tipoadm string,
    tipotransf string, indicatadm string, numeroprocesso string, tipoalteracaoesocial string"""

USER = """
    codigousuario bigint, nomeusuario string, nomeusuariocompl string, senhausuario string,
    tempotolerancia string, horadiaria string, custohora decimal(14,2), nivelusuario string,
    formaavisoagenda string, databaixausuario date, emailusuario string, filtroempresa string,
    perfiltarefas string, edocconsultardocsrecebidos string, edocintervconsultas string,
    edocauth string, edocdatahoraultimaconsulta timestamp_ntz, dataalteracao date,
    habilitarchatonline string, fotousuario binary, statussinczen string, aceitetermo string"""

USER_SECRET_COLUMNS = ("senhausuario", "edocauth")
